"""Reports on inputs, the cohort, labels and rules. Each takes a SparkSession and a site's ``data_dir``."""
