-- DuckDB upper-cases one character to one, so the sharp s is spelled out first.
upper(replace(regexp_replace(gender, '\A${white_space}|${white_space}\z', '', 'g'), 'ß', 'ss'))
