-- Latest name per ad, ad set and campaign with its first three codes.
with rows as (
  select 'ad' as level, ad_id as entity_id, ad_name as name, _airbyte_extracted_at as t from ad_insights
  union all
  select 'adset', adset_id, adset_name, _airbyte_extracted_at from ad_insights
  union all
  select 'campaign', campaign_id, campaign_name, _airbyte_extracted_at from ad_insights),
latest as (
  select * from (
    select *, row_number() over (partition by level, entity_id order by t desc nulls last,
                                 name desc nulls last) as rn
    from rows where entity_id is not null) where rn = 1)
select level, entity_id, name,
       coalesce(trim(split_part(name, '_', 1)), '') as part_1,
       coalesce(trim(split_part(name, '_', 2)), '') as part_2,
       coalesce(trim(split_part(name, '_', 3)), '') as part_3
from latest
