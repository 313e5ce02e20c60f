-- Time text as a timestamp in whole seconds; null if it is unreadable.
CASE
    WHEN regexp_full_match($text, ' *\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?)?)? *')
        AND NOT starts_with(ltrim($text, ' '), '0000')
    THEN try_strptime(split_part(trim($text, ' '), '.', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
END
