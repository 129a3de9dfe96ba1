SELECT r.id, r.name, trim(regexp_replace(p.name, '\s+', ' ', 'g')) AS name_key
FROM roster r JOIN prepared_roster p ON p.id = r.id
