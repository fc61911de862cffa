-- The times at which each job started and went on to succeed.
SELECT DISTINCT job_name, started_at FROM job_runs WHERE succeeded
