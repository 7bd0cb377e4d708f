"""Jobs: each function takes a SparkSession and the folder holding the
project's tables, reads what it needs and returns the job's result as a lazy
DataFrame (jobs with side effects write first, then return what they wrote,
read back)."""
