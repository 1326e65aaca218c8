-- Each offer once for each of its price lists.
-- uses: keyed_offers, list_keys
select * from keyed_offers join list_keys using (seller)
