"""DuckDB equivalents of the text queries that can be fully expressed in SQL."""

EXACT_DUPLICATES = """
select doc_id,
       max(doc_id) over same_text as keep_id,
       count(*) over same_text as group_size,
       row_number() over (partition by coalesce(text, '') order by doc_id desc nulls last) = 1 as kept,
       sha256(coalesce(text, '')) as text_sha256
from documents
window same_text as (partition by coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
with texts as materialized (
    select row_number() over () as row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), words as (
    select row_no, doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place
    from texts
), windows as (
    select *, if(place + 12 <= n_words, string_agg(word, ' ') over thirteen, null) as passage
    from words
    window thirteen as (partition by row_no order by place rows between current row and 12 following)
), judged as (
    select *, (passage is not null and doc_id > min(doc_id) over (partition by passage)) is true as repeats
    from windows
), covered as (
    select *, bool_or(repeats) over (partition by row_no order by place rows 12 preceding) as removed
    from judged
), cleaned as (
    select row_no, count(*) filter (removed) as n_removed,
           string_agg(word, ' ' order by place) filter (not removed) as kept_text
    from covered
    group by row_no
)
select doc_id, len(words) as n_words, coalesce(n_removed, 0) as n_removed,
       sha256(coalesce(kept_text, '')) as kept_sha256
from texts left join cleaned using (row_no)
"""
