-- Postings and deliveries together, with their skill lists. Only deliveries have a delivery_id.
SELECT * EXCLUDE (item),
       coalesce(
           regexp_full_match(
               skills,
               format('(?s){0}\[{0}(?:{1}{0},{0})*(?:{1}{0})?\]{0}', '[[:space:]]*', item)
           ),
           false
       ) AS well_formed,
       [
           regexp_replace(quoted[2:-2], '\\([''"\\])', '\1', 'g')
           FOR quoted IN regexp_extract_all(if(well_formed, skills, ''), '(?s)' || item)
       ] AS skills_list
FROM (
    SELECT *, $$(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$ AS item
    FROM (FROM raw_postings UNION ALL BY NAME FROM deliveries)
)
