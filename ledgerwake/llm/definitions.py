"""Reference DuckDB SQL over a ``documents`` view, defining the expected results of some queries."""

LINES_REMOVED_SQL = r"""
with lines as (
    select doc_id, unnest(string_split(text, chr(10))) as line,
        generate_subscripts(string_split(text, chr(10)), 1) as line_no
    from documents
), filled as (
    select doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) as content,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) as n_words
    from lines
    where content != ''
), ahead as (
    select doc_id, list(line_no) over next as numbers, list(content) over next as contents,
        list(n_words) over next as words, count(*) over (partition by doc_id) as n_lines
    from filled
    window next as (partition by doc_id order by line_no rows between current row and 2 following)
), runs as (
    select doc_id, numbers[1] as first_no, numbers[size] as last_no, contents[1:size] as run
    from ahead, (values (1), (2), (3)) as sizes(size)
    where size <= len(numbers) and (size in (3, n_lines) or list_sum(words[1:size]) >= 30)
), repeats as (
    select * from runs
    qualify row_number() over (partition by run order by doc_id, first_no) > 1
), removed as (
    select distinct doc_id, unnest(generate_series(first_no, last_no)) as line_no, true as gone
    from repeats
), rebuilt as (
    select doc_id, count(gone) as lost,
        coalesce(string_agg(line, chr(10) order by line_no) filter (gone is null), '') as remaining
    from lines left join removed using (doc_id, line_no)
    group by doc_id
)
select doc_id, remaining as text, coalesce(lost, 0)::int as n_removed_lines
from documents left join rebuilt using (doc_id)
"""

QUALITY_COUNTS_SQL = r"""
with split as (
    select doc_id, coalesce(text, '') as content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') as words,
        [x for x in string_split(content, chr(10)) if regexp_matches(x, '[^\x20\x09-\x0D]')]
            as lines
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), triples as (
    select doc_id, place,
        word || ' ' || lead(word) over next || ' ' || lead(word, 2) over next as triple
    from placed
    window next as (partition by doc_id order by place)
), repeats as (
    select doc_id, place from triples
    where triple is not null
    qualify count(*) over (partition by doc_id, triple) > 1
), covered as (
    select doc_id, count(distinct member) as n_covered
    from (select doc_id, unnest([place, place + 1, place + 2]) as member from repeats)
    group by doc_id
)
select doc_id, len(words) as n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) as n_symbols,
    (len(lines) - list_unique(lines))::bigint as n_dup_lines,
    coalesce(n_covered, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from split left join covered using (doc_id)
"""

SECRET_COUNTS_SQL = r"""
with matches as (
    select doc_id, coalesce(text, '') as content,
        regexp_extract_all(
            content,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2
        ) as assigned,
        regexp_extract_all(content, 'AKIA[A-Z0-9]+') as access_keys,
        regexp_extract_all(content, '[0-9a-f]+') as hex_runs
    from documents
)
select doc_id, len([x for x in assigned if length(x) >= 12]) as n_assign,
    len([x for x in access_keys if length(x) >= 18]) as n_access,
    len([x for x in hex_runs if length(x) >= 16]) as n_hex
from matches
"""
