-- uses: clean_lines
SELECT * EXCLUDE (offer_type, origin_zone, destination_zone) FROM clean_lines
