"""Declared schemas of the input tables."""

SCHEMAS = {
    # One row per exported version of a reservation. Amendments and cancellations arrive with a later exported_at.
    "reservations": """
        reservation_id bigint NOT NULL, exported_at timestamp_ntz NOT NULL, property_code string,
        property_city string, property_zip string, series string, reservation_type string, date_booked date,
        arrival_date date, num_nights int, rental_rate double, cancellation_date date,
        transaction_notes string""",
    # One row per listing card in the site's list of managed properties.
    "listings": "row_no bigint NOT NULL, property_code string, url string NOT NULL",
    # One row per scrape of a property page; a higher row_no is more recent.
    "property_details": """
        row_no bigint NOT NULL, property_code string, num_guests int, num_bedrooms int, num_bathrooms double,
        allows_pets string, property_size string, manager_rating double, property_rating double,
        amenities array<string>""",
    # Manually maintained overrides, one row per property.
    "property_rules": "property_code string NOT NULL, is_excluded boolean NOT NULL, city_override string",
    # One row per entry in a property's rate card; both dates are inclusive and a higher row_no is more recent.
    "season_rates": """
        row_no bigint NOT NULL, property_code string, season string NOT NULL, start_date date, end_date date,
        sun double, mon double, tue double, wed double, thu double, fri double, sat double,
        min_nights int NOT NULL""",
    # The stored daily table: at most one row per property and day.
    "property_days": """
        property_code string NOT NULL, day date NOT NULL, property_city string, property_zip string NOT NULL,
        series string NOT NULL, num_guests int, num_bedrooms int, num_bathrooms double, allows_pets int,
        property_size string, manager_rating double, property_rating double, weekend double NOT NULL,
        season string, min_nights int NOT NULL, reservation_type string, daily_rental_rate double NOT NULL,
        occupied int NOT NULL""",
    # Forecasts per property, day and model. May contain duplicates.
    "forecast_scores": """
        property_code string NOT NULL, day date NOT NULL, model string NOT NULL, prob double NOT NULL""",
    # Out-of-fold scores: at most one row per property, day and model.
    "validation_scores": """
        property_code string NOT NULL, day date NOT NULL, model string NOT NULL, fold int NOT NULL,
        occupied int NOT NULL, prob double NOT NULL""",
    # One row per price test log entry; both dates are inclusive and a higher row_no supersedes earlier entries.
    "price_tests": "row_no bigint NOT NULL, property_code string, start_date date, end_date date, change_pct int",
    # One row per raw yearly CSV export from an office.
    "export_files": """
        file_id bigint NOT NULL, office_id bigint NOT NULL, export_year int NOT NULL,
        file_name string NOT NULL, received_at timestamp_ntz NOT NULL, content binary NOT NULL""",
    # One row per web page fetch; html is null if the fetch failed.
    "site_pages": """
        page_id bigint NOT NULL, page_kind string NOT NULL, url string NOT NULL,
        fetched_at timestamp_ntz NOT NULL, html string""",
}

# The tables that determine which properties are managed.
PROPERTY_TABLES = ("listings", "property_details", "property_rules")
