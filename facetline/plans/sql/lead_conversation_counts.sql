-- Lead documents per chat page, conversation and source, before deduplication.
select pancake_data.page_id as page_id, pancake_data.conversation_id as conversation_id, source,
       count(*) as lead_rows
from leads
group by all
