"""Jobs that read input paths, write to an output folder and return their main result as a DataFrame."""
