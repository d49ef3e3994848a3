SELECT id, date_open_id::VARCHAR AS date_open, date_close_id::VARCHAR AS date_close FROM branch
