SELECT * FROM call_log WHERE upper(rtrim(status, ' ')) = 'DROP'
