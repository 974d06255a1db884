"""The reports: lazy DataFrame -> DataFrame functions."""
