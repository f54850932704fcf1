-- DuckDB's levenshtein counts bytes, so each pair is first respelled with one ASCII byte per character.
WITH towns AS (
    SELECT town, count(*) AS n, regexp_extract_all(town, '(?s).') AS letters
    FROM {{_silver}}
    WHERE town <> ''
    GROUP BY town
),
pairs AS (
    SELECT
        rare.town,
        rare.n AS record_count,
        common.town AS suggested_town,
        common.n AS suggested_count,
        list_transform([rare.letters, common.letters], lambda word: array_to_string(
            list_transform(word, lambda letter: chr(list_position(rare.letters || common.letters, letter))), ''
        )) AS words
    FROM towns AS rare
    JOIN towns AS common ON common.n >= 20 * rare.n
)
SELECT * EXCLUDE (words), levenshtein(words[1], words[2])::INTEGER AS edit_distance
FROM pairs
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY town ORDER BY edit_distance, suggested_count DESC, suggested_town) = 1
