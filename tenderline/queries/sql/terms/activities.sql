-- The activities, with folded kinds and their links.
SELECT * REPLACE (lower(rtrim(kind)) AS kind), 'https://forms.example/' || code AS url FROM activity
