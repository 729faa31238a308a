"""Incremental jobs over the event tables read as streams."""
