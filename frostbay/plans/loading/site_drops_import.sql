SELECT * FROM ${raw_tables_register}
