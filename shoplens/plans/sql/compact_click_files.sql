{read_ad_clicks}
