"""Writers: result stores (files or databases) and message topics."""
