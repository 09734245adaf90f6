"""Named jobs over a folder of tables. Each takes a session and the folder
holding `cdc_files`, `change_log` and `sale_snapshot` (and, for the derived
feeds, other tables), and returns the job's result as a DataFrame."""
