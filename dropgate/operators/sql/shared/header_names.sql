[replace(lower(regexp_replace(field, '^{{space}}+|{{space}}+$', '', 'g')), '_', ' ')
 FOR field IN fields]
