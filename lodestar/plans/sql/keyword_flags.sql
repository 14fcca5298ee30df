SELECT text,
       CAST(coalesce(list_has_any(string_split_regex(lower(text), '[ \t\n\x0B\f\r]+'),
            ['coffee', 'latte', 'espresso', 'cappuccino', 'macchiato', 'cortado', 'barista',
             'flat white', 'pour over', 'french press']), false) AS INTEGER) AS flag
FROM (SELECT DISTINCT text FROM posts)
