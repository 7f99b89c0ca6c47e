name, address, type, bedroom_limit, guest_limit, expiration_date, location, x, y
