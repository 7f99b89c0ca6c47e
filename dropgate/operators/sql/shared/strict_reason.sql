CASE WHEN NOT regexp_matches(concat(name, address), '{{visible}}') THEN 'Missing mandatory fields'
     WHEN NOT regexp_full_match(bedroom_limit, '{{space}}*([+-]?\d+)?{{space}}*')
          OR NOT regexp_full_match(guest_limit, '{{space}}*([+-]?\d+)?{{space}}*')
     THEN 'Invalid Bedroom/Guest Limit'
     WHEN regexp_matches(expiration_date, '{{visible}}')
          AND NOT (regexp_full_match(expiration_date, '\d\d/\d\d/\d{4}')
                   AND expiration_date[7:] <> '0000'
                   AND try_strptime(expiration_date, '%d/%m/%Y') IS NOT NULL)
     THEN 'Invalid Expiration Date'
END
