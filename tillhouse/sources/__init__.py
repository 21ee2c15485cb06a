"""Readers and writers for the shop's feeds: exported tables, buffer files, topics, API dumps."""
