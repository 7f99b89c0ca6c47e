['address', 'bedroom limit', 'expiration date', 'guest limit', 'location', 'name', 'type', 'x', 'y']
