"""Inputs and outputs: study folders, SAS transport files and CSV."""
