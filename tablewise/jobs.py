"""Every job of the library by name, for the command line.

A job takes ``(spark, root)``, where ``root`` is a folder of ``<table>.parquet``
files, plus optional keyword parameters, and returns a DataFrame. Jobs that
write tables put them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from tablewise.plans import baskets, dining, film, market, market_audit, market_script, rentals
from tablewise.streaming import ingest, totals

JOBS = {
    # dining
    "dining_avg_price": dining.dining_avg_price,
    "dining_max_price": dining.dining_max_price,
    "dining_type_count": dining.dining_type_count,
    "dining_distinct_type_count": dining.dining_distinct_type_count,
    "dining_chef_avg_price": dining.dining_chef_avg_price,
    "dining_priciest_restaurants": dining.dining_priciest_restaurants,
    "dining_chef_priciest": dining.dining_chef_priciest,
    "dining_price_extremes": dining.dining_price_extremes,
    "dining_chef_reach": dining.dining_chef_reach,
    "dining_approx_median_price": dining.dining_approx_median_price,
    "dining_load_typed": dining.dining_load_typed,
    "dining_script_run": dining.dining_script_run,
    # market
    "market_out_of_stock": market.market_out_of_stock,
    "market_unlisted_products": market.market_unlisted_products,
    "market_purchase_count_except": market.market_purchase_count_except,
    "market_bought_x_not_y": market.market_bought_x_not_y,
    "market_discounted_prices": market.market_discounted_prices,
    "market_customer_purchases": market.market_customer_purchases,
    "market_annual_value": market.market_annual_value,
    "market_annual_revenue": market.market_annual_revenue,
    "market_top_annual_value": market.market_top_annual_value,
    "market_top_annual_revenue": market.market_top_annual_revenue,
    "market_cheapest_shipping": market.market_cheapest_shipping,
    "market_shipping_method_extremes": market.market_shipping_method_extremes,
    "market_top_product_sellers": market.market_top_product_sellers,
    "market_best_category": market.market_best_category,
    "market_merchant_customer_spend": market.market_merchant_customer_spend,
    "market_merchant_state_revenue": market.market_merchant_state_revenue,
    "market_spend_extremes": market.market_spend_extremes,
    "market_top_bottom_spenders": market.market_top_bottom_spenders,
    "market_unsold_listings": market.market_unsold_listings,
    "market_orders_without_buyer": market.market_orders_without_buyer,
    "market_multi_buyer_orders": market.market_multi_buyer_orders,
    "market_product_buyer_counts": market.market_product_buyer_counts,
    "market_approx_buyers_per_product": market.market_approx_buyers_per_product,
    "market_top_products_by_lines": market.market_top_products_by_lines,
    "market_approx_top_products": market.market_approx_top_products,
    "market_out_of_stock_current": market.market_out_of_stock_current,
    "sell_listing_history": market.sell_listing_history,
    "place_late_arrivals": market.place_late_arrivals,
    "market_sales_fact_build": market.market_sales_fact_build,
    "market_discount_apply": market.market_discount_apply,
    "sell_current_listing_merge": market.sell_current_listing_merge,
    "market_primary_key_audit": market_audit.market_primary_key_audit,
    "market_foreign_key_audit": market_audit.market_foreign_key_audit,
    "market_domain_audit": market_audit.market_domain_audit,
    "market_range_audit": market_audit.market_range_audit,
    "date_text_audit": market_audit.market_date_text_audit,
    "market_load_validate": market_audit.market_load_validate,
    "market_script_run": market_script.market_script_run,
    # film (a folder holding the fifteen film tables)
    "film_category_avg_length": film.film_category_avg_length,
    "film_category_length_extremes": film.film_category_length_extremes,
    "film_renters_except": film.film_renters_except,
    "film_rented_x_not_y": film.film_rented_x_not_y,
    "film_top_actors_by_language": film.film_top_actors_by_language,
    "film_store_duration_count": film.film_store_duration_count,
    "film_rented_for_days": film.film_rented_for_days,
    "film_largest_cast": film.film_largest_cast,
    "film_constraint_audit": film.film_constraint_audit,
    "film_script_run": film.film_script_run,
    # rentals and payments as the film shops send them
    "film_overdue_rentals": rentals.film_overdue_rentals,
    "film_payment_reconciliation": rentals.film_payment_reconciliation,
    "film_double_booked_copies": rentals.film_double_booked_copies,
    # baskets and cohorts
    "market_bought_together": baskets.market_bought_together,
    "market_customer_retention": baskets.market_customer_retention,
    # streams (run to the end of what has arrived, then stop)
    "place_stream_ingest": ingest.place_stream_ingest,
    "serves_stream_ingest": ingest.serves_stream_ingest,
    "dining_daily_takings_stream": totals.dining_daily_takings_stream,
    "dining_daily_takings": totals.dining_daily_takings,
    "market_annual_revenue_stream": totals.market_annual_revenue_stream,
}
