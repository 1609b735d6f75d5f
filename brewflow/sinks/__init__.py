"""Writers for the archive and statistics datasets, markers and publishers."""
