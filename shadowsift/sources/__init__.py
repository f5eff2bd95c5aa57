"""I/O for numeric text files, header files and job output folders."""
