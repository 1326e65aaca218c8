-- The listings whose competitor code and platform key have different sets of products.
-- uses: rival_offers
select *, not list_has_any(code_ids, platform_ids) as disjoint
from (
    select idrival, extcode, product_id, producer_id, count(*) as offers
    from rival_offers
    group by all
)
join (
    select idrival, extcode, list(id order by id) as code_ids from competitor_links group by all
) using (idrival, extcode)
join (
    select ext_prodid as product_id, ext_mfid as producer_id, list(id order by id) as platform_ids
    from platform_links
    where platform = 'iacsv'
    group by all
) using (product_id, producer_id)
where code_ids <> platform_ids
