"""DataFrame -> DataFrame building blocks: feed, messages, mart, buckets, detector, reports."""
