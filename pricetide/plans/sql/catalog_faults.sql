-- The rows that each integrity check examines, and those that fail it.
with ids as (select id from products),
verdicts(check_name, sound) as (
    select 'unknown_layout', lower(layout) in (
        'iacsv', 'eprica', 'mapteka', 'april_krdcsv', 'sklit_client', 'unico', 'iaprotek',
        'katrenvrn', 'april_krd', 'april', 'yugfarm', 'manuscript', 'medlineklg', 'iafivemin',
        'iametr', 'pharmmarket', 'top1000', 'farmnet', 'fefivemin'
    )
    from feed_formats
    union all
    select 'missing_list', kodpost in (select kodpost from price_lists) from feed_formats
    union all
    select 'repeated_key', 1 = count(*) over (
        partition by [trim(ifnull(part, ''), ' ') for part in [mask, id1, id2]]
    )
    from feed_formats
    union all
    select 'missing_competitor', idrival in (select idrival from competitors) from price_lists
    union all
    select 'repeated_code', code is null or count(*) over (partition by code) = 1
    from products
    where prod_class = 14745601 and prod_type = 14745601
    union all
    select 'missing_parent', pid in (from ids)
    from products
    where prod_class = 14745603 and prod_type = 14745604
    union all
    select 'unusable_cost', svss > 0 from product_costs
    union all
    select 'orphan_competitor_link', id in (from ids) from competitor_links
    union all
    select 'orphan_platform_link', id in (from ids) from platform_links
    union all
    select 'orphan_price', product_id in (from ids) from stored_prices
),
checks as (
    select unnest([
        'unknown_layout', 'missing_list', 'repeated_key', 'missing_competitor', 'repeated_code',
        'missing_parent', 'unusable_cost', 'orphan_competitor_link', 'orphan_platform_link',
        'orphan_price'
    ]) as check_name
)
select c.check_name, count(v.check_name) as checked, checked - count(*) filter (v.sound) as faulty
from checks c
left join verdicts v using (check_name)
group by c.check_name
