len(list_filter(:argument, lambda kind: kind IS DISTINCT FROM 'VARCHAR')) = 0
