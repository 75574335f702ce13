"""Sources of report data: plain files, zip archives and stored chunks behind one interface."""
