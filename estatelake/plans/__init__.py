"""End-to-end jobs over a landing folder or the catalog: the callable reports and the layer refreshes."""
