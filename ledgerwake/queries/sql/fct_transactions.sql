SELECT * EXCLUDE (as_of) FROM rebuilt_facts WHERE as_of = 3
