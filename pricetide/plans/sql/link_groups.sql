-- The groups of products that shared outside keys tie together.
with recursive links as (
    select *
    from (
        select id, [idrival::text, extcode] as outside_key from competitor_links
        union all
        select id, [platform, ext_prodid, ext_mfid] from platform_links
    )
    semi join products using (id)
),
spokes as (select distinct id, min(id) over (partition by outside_key) as hub from links),
ties(a, b) as (select id, hub from spokes union select hub, id from spokes),
reach(id, origin) as (
    select id, id from links
    union
    select b, origin from reach join ties on a = id where origin < b
)
select id, min(origin) as group_id, count(*) over (partition by min(origin)) as group_size
from reach
group by id
