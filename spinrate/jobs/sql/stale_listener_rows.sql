SELECT * FROM listener_state c WHERE c.state_date IS NOT NULL AND c.state_date <> DATE '{as_of}'
