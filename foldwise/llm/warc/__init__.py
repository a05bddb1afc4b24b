"""Read and write web archive (WARC) files, and merge their captures into a single index."""
