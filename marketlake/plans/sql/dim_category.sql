SELECT category_key, category_name, category_desc FROM loaded_categories
