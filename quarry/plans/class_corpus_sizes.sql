-- Messages, tokens and distinct tokens per class.
WITH clean AS (
  SELECT min(msg_id) AS msg_id, labels, message FROM (
    SELECT msg_id,
           CASE lower(regexp_replace(v1, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
                WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS labels,
           v2 AS message
    FROM sms_messages) r
  WHERE labels IS NOT NULL AND message IS NOT NULL
  GROUP BY labels, message),
toks AS (
  SELECT msg_id, labels::INTEGER AS labels,
    list_filter(list_transform(list_filter(regexp_extract_all(lower(message), '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'),
                                           lambda t: regexp_full_match(t, '[\p{L}\p{Nd}]+')),
                               lambda t: regexp_replace(t, '[^\x{00}-\x{7F}]', '', 'g')),
                lambda t: t <> '') AS tokens
  FROM clean),
spell AS (
  SELECT token, arg_min(word, (dist, -freq, word)) AS out FROM (
    SELECT u.token, w.word, w.freq, levenshtein(u.token, w.word) AS dist
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM toks) u, word_list w
    WHERE regexp_full_match(u.token, '[a-z]+')
      AND u.token NOT IN (SELECT word FROM word_list)
      AND levenshtein(u.token, w.word) <= 2) c
  GROUP BY token),
prep AS (SELECT s.msg_id, s.labels, coalesce(r.tokens, []::VARCHAR[]) AS tokens FROM toks s LEFT JOIN (SELECT msg_id, list(x ORDER BY pos) FILTER (WHERE x IS NOT NULL) AS tokens FROM (
    SELECT t.msg_id, t.pos, CASE WHEN coalesce(sw.stop, FALSE) = FALSE AND coalesce(sp.out, t.token) <> '' THEN coalesce(w.lemma, coalesce(sp.out, t.token)) END AS x
    FROM (SELECT msg_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM toks) t
    LEFT JOIN spell sp ON sp.token = t.token
    LEFT JOIN word_list sw ON sw.word = coalesce(sp.out, t.token) AND sw.stop
    LEFT JOIN word_list w ON w.word = coalesce(sp.out, t.token) AND w.lemma IS NOT NULL) GROUP BY msg_id) r USING (msg_id))
SELECT labels, count(*)::BIGINT AS n_messages, sum(len(tokens))::BIGINT AS n_tokens,
       (SELECT count(DISTINCT t)::BIGINT FROM (SELECT unnest(p2.tokens) AS t FROM prep p2 WHERE p2.labels = p.labels)) AS n_distinct
FROM prep p GROUP BY labels
