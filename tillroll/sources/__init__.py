"""Readers of the landing tables and delivered files; table writers and report exports."""
