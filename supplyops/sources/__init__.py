"""Raw input readers and table storage for any file system that Spark supports."""
