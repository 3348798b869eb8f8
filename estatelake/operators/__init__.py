"""DataFrame -> DataFrame operators: row rules, cleaners, the fact join, KPIs and checks."""
