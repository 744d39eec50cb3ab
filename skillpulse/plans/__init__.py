"""Jobs that read the project's tables from a folder and run the operators over them."""
