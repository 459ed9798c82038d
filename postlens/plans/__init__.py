"""Query plans over the project's tables.  Each public function takes a
SparkSession and the folder holding the tables, and returns a DataFrame."""
