"""Readers of the stored tables, the feed and workbooks, and the versioned table writer."""
