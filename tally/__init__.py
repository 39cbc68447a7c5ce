"""tally: line-oriented summarizing jobs (word, value and first-token
frequencies, distinct values, means and maxima) expressed as Spark
DataFrame plans, plus the bookkeeping around them (input folders, job
submissions and their run lifecycle)."""

__version__ = "0.1.0"
