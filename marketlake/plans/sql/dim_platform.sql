SELECT platform_key, platform_name, blockchain FROM loaded_platforms
