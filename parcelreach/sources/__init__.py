"""Readers and writers for the files and tables that the study consumes and publishes."""
