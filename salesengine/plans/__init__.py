"""Jobs that read the tables of a data folder and run one operator or pipeline."""
