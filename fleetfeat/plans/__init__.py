"""Jobs: each public function takes a SparkSession and a tables folder and
returns the job's result as a DataFrame."""
