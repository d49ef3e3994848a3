SELECT id, date_close_id, if(date_close_id IS NULL, 'Действующий', 'Закрытый') AS is_open FROM branch
