"""Query plans: each public function takes a SparkSession and the folder
holding the tables and returns a lazy DataFrame with the documented columns."""
