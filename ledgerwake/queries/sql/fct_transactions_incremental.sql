SELECT * EXCLUDE (built) FROM merged_facts WHERE built = 2
