-- uses: requests
WITH cleaned AS (
    SELECT *, [pair FOR pair IN coalesce(connection_info, []) IF concat(pair.name) NOT IN (
        'password', 'oauth_token', 'access_token', 'client_secret', 'auth_token', 'refresh_token',
        'auth_consumer_key', 'auth_consumer_secret', 'auth_access_token', 'auth_access_token_secret',
        'shared_secret', 'private_key', 'secret', 'api_key', 'token', 'seller_token', 'api_secret',
        'sp_api_refresh_token'
    )] AS kept
    FROM requests
)
SELECT request_id, strftime(requested_at, '%Y_%m') AS log_month,
    strftime(requested_at, '%Y-%m-%dT%H:%M:%S+00:00') AS logged_time, kept AS connection_info,
    (coalesce(len(connection_info), 0) - len(kept))::INT AS removed_count
FROM cleaned
