"""Readers and writers: CSV shards, protocol-buffer wire format, record files, images."""
