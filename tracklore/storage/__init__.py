"""Storage utilities: file system paths, versioned output folders and the shared scratch folder."""
