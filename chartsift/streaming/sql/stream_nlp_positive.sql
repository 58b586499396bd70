SELECT * FROM positive_rows
