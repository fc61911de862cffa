SELECT model, column_name, check_name, failures, passed FROM refresh_job WHERE run_no = 1
