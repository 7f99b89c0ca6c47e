nullif(fields[list_position(header, 'name')], '') AS name,
nullif(fields[list_position(header, 'address')], '') AS address,
nullif(fields[list_position(header, 'type')], '') AS type,
nullif(fields[list_position(header, 'bedroom limit')], '') AS bedroom_limit,
nullif(fields[list_position(header, 'guest limit')], '') AS guest_limit,
nullif(fields[list_position(header, 'expiration date')], '') AS expiration_date,
nullif(fields[list_position(header, 'location')], '') AS location,
nullif(fields[list_position(header, 'x')], '') AS x,
nullif(fields[list_position(header, 'y')], '') AS y
