"""Readers and writers. Every location is a Hadoop URI, so local paths, HDFS and `s3a://` all work."""
