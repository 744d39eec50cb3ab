"""Readers of landed feed responses, snapshot histories and the dictionary; table writers."""
