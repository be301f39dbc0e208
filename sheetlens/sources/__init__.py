"""Reading and writing sheets: CSV and xlsx files, upload tables and landing folders."""
