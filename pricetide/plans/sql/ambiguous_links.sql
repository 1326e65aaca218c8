-- The outside keys and barcodes with more than one existing product.
with targets as (
    select 'competitor' as kind, idrival, extcode as ext_key, id from competitor_links
    union all by name
    select 'platform' as kind, platform, ext_prodid as ext_key, ext_mfid, id from platform_links
    union all by name
    select 'barcode' as kind, code as ext_key, pid as id
    from products
    where prod_class = 14745603 and prod_type = 14745604 and code is not null
)
select
    kind, idrival, platform, ext_key, ext_mfid,
    count(distinct id) as products,
    min(id) as min_id,
    max(id) as max_id
from targets
semi join products using (id)
group by all
having count(distinct id) > 1
